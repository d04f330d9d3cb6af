"""mercata: a commerce lakehouse on Apache Spark.

Raw customer, product, order, order-line, payment and shipment files land in
bronze with lineage; declarative entity contracts conform them into typed,
validated, deduplicated and reconciled silver tables; marts, audits and
analytics are plain DataFrame plans over silver. Every job is a function of a
SparkSession and DataFrames (or a folder of bronze tables), so Catalyst plans
and distributes all of the work.
"""

__version__ = "0.1.0"
