"""starlayer: a Spark-native sales warehouse.

Raw CRM and ERP extracts are loaded into a bronze layer, cleaned into a silver
layer and published as a gold star schema (customer and product dimensions and
a sales fact). Data-quality checks, reports and streaming variants of the
cleansing jobs run on top. Every operator is a DataFrame transformation, so the
whole pipeline is planned by Catalyst and runs distributed.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
