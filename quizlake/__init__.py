"""quizlake: change-data-capture, history and star-schema analytics for an
online multiple-choice test platform, written as Spark DataFrame jobs.

Layers:
  sources/    reading tables and message streams, writing sinks
  functions/  column expressions shared by every layer
  operators/  DataFrame -> DataFrame building blocks (CDC, history walk, layout)
  plans/      the data jobs: silver state, gold star schema, dashboard metrics
  streaming/  Structured Streaming versions of the ingestion and refresh jobs
"""
