"""herdsense: behaviour analytics for collar accelerometer recordings on Spark.

The package turns landed archives of three-axis recordings into a typed sample
table, derives movement metrics per animal (gravity units, magnitude, ENMO,
ODBA, VeDBA, an adaptive low-pass filter), summarises them into labelled time
windows and look-back sequences, and trains, tunes and compares behaviour
classifiers.  Every step is a DataFrame transformation or a Spark ML job, so
the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
