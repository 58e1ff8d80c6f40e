"""The jobs: functions of (session, folder of tables) that return DataFrames."""
