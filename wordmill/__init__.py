"""wordmill: word counts, stop words and inverted indexes over text corpora, on Spark.

The corpus is a table of lines (or a folder of text files). Every job is a
DataFrame plan: tokenizing is a regex extraction plus ``explode``, counting is a
partial + final hash aggregate, skip lists are anti joins, and the indexes are
grouped collections built from per-document term frequencies.
"""

__version__ = "0.1.0"
