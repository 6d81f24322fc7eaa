"""studyloom: a Spark-native engine for research-dataset catalogs.

It turns landed API responses and web pages into a deduplicated catalog of
projects, files, keywords, people and licenses; plans downloads and settles
their outcomes; labels each project by the files it holds and by subject; and
produces the ranked tables behind the catalog reports.

Every step is a DataFrame-to-DataFrame function, so steps compose with
``DataFrame.transform`` and Catalyst plans the whole chain at once.
"""

__version__ = "0.1.0"
