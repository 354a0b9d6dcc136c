"""Sales reports.

Reports do not force dimension broadcasts: Spark broadcasts dimensions below the session's size
threshold and uses a shuffle join otherwise. Where the measure allows, facts are pre-aggregated by
join key to avoid skew from high-volume products or customers.
"""
