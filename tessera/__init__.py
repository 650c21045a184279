"""tessera: behavioural-data analytics as composable Spark DataFrame jobs.

Web-log reports, view-log parsing, meal-review cleaning and encoding,
neighbourhood and factor-model recommenders with top-k evaluation, daily
quote time series, text features, classifiers, frequent-pattern mining and
sliding-window streaming leaderboards.  Every job is declared with the
DataFrame API so Catalyst plans it; Python runs only inside Spark tasks.
"""

from tessera.session import build_session, run_dir, ensure_checkpoint_dir

__all__ = ["build_session", "run_dir", "ensure_checkpoint_dir"]
