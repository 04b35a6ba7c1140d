"""Table-level jobs: each function takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a folder holding the input tables as Parquet datasets named
after the tables (telemetry_msgs, expense_lines, zone_boxes, vehicle_state,
alert_log, heartbeat_log).  Parameters a job needs (a report day, limits,
as-of times) are keyword arguments with the defaults used in operation.
"""
