-- The greatest mark on the source's clock.
SELECT max(last_loaded_time) - INTERVAL 330 MINUTE FROM load_time_tracker
