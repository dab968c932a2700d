"""Race analytics on Spark.

Turns landed race-result feeds into stored tables, builds point-in-time form and
within-field features per runner, trains and applies Spark ML models, evaluates
logged predictions and past picks, and profiles missing data. Every job is a
DataFrame plan; see ``paddock.plans`` for the runnable entry points.
"""

RK = ["race_date", "meet_code", "race_id"]
"""A race key. ``race_id`` is only the race number within one day at one track."""

RUNNER_KEY = RK + ["horse_id"]
