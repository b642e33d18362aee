"""Jobs: each reads the tables of a data folder, runs operators and returns a DataFrame.

Jobs that must keep tables (quarantines, profiles, centres) write them under
a fresh run folder from :func:`caudal.config.run_dir`, or under ``out_dir``
when the caller passes one.
"""
