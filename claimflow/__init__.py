"""claimflow: medical-claims feeds to curated, validated tables on Spark.

Raw vendor feeds (claim lines and their patient, plan, code, drug and provider
lookups) are landed as Parquet, enriched, validated field by field,
de-duplicated per entity and published as curated tables, with every rejected
record and its reasons kept in one error table.
"""

__all__ = ["schemas"]
