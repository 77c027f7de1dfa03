"""tillroll: retail order analytics as Spark DataFrame jobs.

Reads eight retail tables (categories, suppliers, products, product_supplier,
customers, employees, order_headers, order_items), checks their declared keys
and rules, and computes revenue, margin, trend, lifetime value, product,
fulfilment, employee and supplier reports, dashboard datasets, generators and
streaming jobs, all on Spark's own operators.
"""

__version__ = "0.1.0"
