"""The models: functions from input DataFrames to report DataFrames."""
