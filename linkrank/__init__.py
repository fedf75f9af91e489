"""linkrank: link-graph extraction and damped page ranking on Spark.

Reads wiki-style pages from line tables or dump files, extracts titles and
``[[...]]`` links, builds the link graph, runs ten damped ranking rounds and
publishes a sorted ranking, together with the quality and monitoring
reports that explain it. Every step is a DataFrame operator made of
built-in Spark expressions.
"""
