"""cellcast: validated regression models from observations keyed by place and time.

Observations of a score and a count per grid cell and hourly slot are turned
into per-cell group statistics, split per region at the midpoint date, given
history features through five ever coarser keys, and cross-validated with
four regressor families. Every step is a Spark DataFrame plan over all
regions at once; only metrics and fold models are small enough to name.
"""

__version__ = "0.1.0"
