"""Order cleaning, data quality and customer lifetime value on Apache Spark."""
