"""reelmart: a film and television catalogue warehouse on Spark.

The library loads the catalogue's tab-separated dumps, checks them, stages
them, builds a star-schema warehouse (four dimensions, two facts) and answers
slice, dice, roll-up and drill-down questions over it, with distribution
summaries and two-sample t-tests.  Every step is a DataFrame function, so
Catalyst plans the whole job and the work spreads over the cluster.
"""

__version__ = "0.1.0"
