SELECT trip_id, sample_no, speed, previous_speed, status FROM ${parts/moving_samples}
