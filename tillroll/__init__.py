"""tillroll: retail sales cleaning and period reporting on Spark.

Raw CSV uploads are cleaned into a day-partitioned sales table; weekly and
monthly report periods are summarised by seven analyses, gathered into one
bundle per period, narrated, outlined for documents and listed in a digest.
Every step is a DataFrame -> DataFrame function that runs once for all
periods and all uploads, so the number of Spark jobs never depends on how
many periods or files there are.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
