SELECT *, pos.lat, pos.lon FROM telemetry WHERE abs(pos.lat) <= 90 AND abs(pos.lon) <= 180
