"""rentscope: car-rental KPIs and data-quality jobs expressed as Spark DataFrame plans.

Every operator takes and returns DataFrames; nothing is collected to the driver.
See README.md for the module map.
"""

__version__ = "0.1.0"
