"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and column names, gives one defined result
for null, empty, very long and repeated texts, and keeps whole results: no
row, text or match is capped or sampled. Python in tasks works on Arrow
batches; Spark partitions, shuffles, joins and counts.
"""
