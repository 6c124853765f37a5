"""Error analysis of a binary classifier's scores on Spark.

Given a table of events with a true label and a model score (payments scored for fraud),
tag each row TP/FP/TN/FN, report confusion counts, threshold sweeps and precision-recall
curves, find the users the model got wrong and return their time-ordered histories.
"""

from score_audit.inspector import ScoredTable
from score_audit.roles import DEFAULT_ROLES, Roles, bind_scored_table, check_roles

__all__ = ["DEFAULT_ROLES", "Roles", "ScoredTable", "bind_scored_table", "check_roles"]
