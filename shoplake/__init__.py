"""shoplake: an e-commerce analytics lake on Spark.

Raw click and order messages, user and product extracts and dropped files are landed
in a bronze layer, cleaned into silver tables, rolled up into sessions and gold facts,
modelled a second time as staged tables and marts, checked for quality and served to a
relational database.  Every step is a DataFrame plan that Catalyst optimises.
"""

__version__ = "0.1.0"
