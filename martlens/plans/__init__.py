"""The jobs: functions from input DataFrames to result DataFrames, plus
``*_job(spark, data_dir)`` wrappers that read the stored tables of a folder."""
