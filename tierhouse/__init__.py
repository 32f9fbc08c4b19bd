"""tierhouse: a layered (bronze / silver / gold) sales warehouse on Spark.

Raw CRM and ERP extracts are parsed into typed bronze tables, cleaned into
silver tables with reusable DataFrame operators, and published as a star
schema of customers, products and sales (gold).  Every step is a Spark
DataFrame job; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
