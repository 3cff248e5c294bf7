"""weftlog: Spark-native ETL and two-stream correlation for game-server logs.

Raw delimited log lines become typed tables; two logs are joined inside event-time
windows, paired under a timeout, or reconciled with alerts for whatever is missing;
chat text is tokenised and counted.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code plans as a batch job or
as a Structured Streaming query, and Catalyst chooses the physical strategy.
"""

__version__ = "0.1.0"
