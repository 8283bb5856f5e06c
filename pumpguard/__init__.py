"""pumpguard: early warning of piston failure in pump trucks, as Spark DataFrame jobs.

Readings land as per-sample files; the library reduces each sample to statistical
features, encodes categories, trains tree ensembles over stratified folds with MLlib,
and blends, thresholds and evaluates the stored scores.
"""

__version__ = "0.1.0"
