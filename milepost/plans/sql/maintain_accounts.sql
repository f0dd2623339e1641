SELECT id AS account_id, name AS username, kind AS account_role,
    times[1] AS last_login, times[2] AS issued_at, times[3] AS expires_at
FROM ${parts/replayed_registries}
WHERE entity = 'account'
