"""repopulse: Spark-native analytics over the activity feed of source-code repositories.

Sightings (one repository appearing in one poll of a repository search service) arrive as
landed search responses, as tab-separated feed lines, or as a typed table. The library turns
them into typed rows and answers per-language questions: how many distinct repositories were
seen, how many in each 60-second arrival batch, their average star count and the most
frequent words of their descriptions. The same DataFrame operators run on stored tables and
on Structured Streaming input.

Layout:
    functions/  column expressions (text cleaning, parsing, time arithmetic)
    sources/    readers and decoders for the landed inputs
    operators/  DataFrame -> DataFrame operators
    sinks/      writers: text export, tables, result payload delivery
    streaming/  Structured Streaming jobs with checkpointed state
    plans/      ready-made queries of (spark, data_dir) over the stored tables
"""

__version__ = "0.1.0"
