"""taskpulse: task KPIs, drill-downs and task lifecycle on Apache Spark.

From tables of tasks, workflow stages and assignees the library computes
backlog, to-do, in-progress and done counts with completion rates per
assignee, project, year and quarter; regroups, pivots and filters them;
drills from any figure back to its tasks; and keeps completion dates current
from a log of task changes, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
