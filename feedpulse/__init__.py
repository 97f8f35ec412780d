"""feedpulse: batch and streaming analytics for a news and video feed, on Spark.

Every job is a function from DataFrames to a DataFrame.  The ``plans``
package holds the jobs (KPIs, cohorts, queues, interest profiles, keyword
and similarity graphs, click-through samples and rankers), ``sources`` the
typed readers, ``functions`` the column expressions they share,
``operators`` the reusable multi-step operators and sinks, and
``streaming`` the incremental versions of the counters.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
