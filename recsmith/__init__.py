"""recsmith: a Spark-native product recommender.

The library turns a shop's behaviour log into user-item ratings, fits and
evaluates alternating-least-squares factor models, finds each product's
nearest neighbours by title words, publishes and decodes behaviour messages,
and keeps ratings, scores and models fresh from a message stream.

Every public function takes and returns Spark DataFrames (or writes them to
paths given by the caller); nothing that grows with the data is collected to
the Spark driver.
"""

__version__ = "0.1.0"
