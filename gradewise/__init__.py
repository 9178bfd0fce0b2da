"""gradewise: Spark-native preparation, exploration and modelling of student grade data.

The library turns a raw table of course results into a cleaned, label-oriented,
outlier-trimmed and standardised table; profiles it; produces the data behind
exploratory charts; fits and evaluates ridge models of the final grade; and
scores new requests with a stored model, in batch or as a stream.

Every operator is a plain function over Spark DataFrames. Fitting steps
aggregate on the executors and bring back only parameters whose size depends
on the number of columns, never on the number of rows. Applying steps are
stateless column expressions.
"""

__version__ = "0.1.0"
