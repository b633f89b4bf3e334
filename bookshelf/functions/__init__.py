"""Column helpers: strict JSON decoding of request bodies and captured answers,
Unicode text normal forms, day and hour buckets, and request URLs.

The Arrow-batched helpers here run inside Spark's Python workers. Their modules
are pickled by value, so executors need no copy of this package installed.
"""

from pyspark import cloudpickle

from bookshelf.functions import answers, jsonbody, text

for _module in (text, jsonbody, answers):
    cloudpickle.register_pickle_by_value(_module)
