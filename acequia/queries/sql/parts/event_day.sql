-- The UTC day of event_time.
make_timestamp(epoch_us(event_time))::DATE
