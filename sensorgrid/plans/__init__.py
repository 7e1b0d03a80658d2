"""The network's jobs, composed from sources, operators and models.

A job takes a session and the folder of the raw tables and returns its result. Jobs that store
something also take an `out_dir`. The steps behind them take and return DataFrames. Beside most
jobs lies a `.sql` file that states the same result in the plainest way; see `plain_sql`.
"""
