"""The data jobs: silver state, gold star schema, dashboard metrics, history,
quality and layout. Each job is a function of ``(spark, data_dir)``."""
