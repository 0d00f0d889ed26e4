"""De-identification and reporting for marketplace order data, built on Spark DataFrames.

The package reads the raw marketplace tables (customers, sellers, products, orders with their
items, payments and reviews, zip-prefix geolocation and category translations), pseudonymises
them with a salted SHA-256 hash, coarsens values that could single a person out (bands, months,
truncated coordinates, presence flags instead of free text), joins them into one wide order
summary and publishes reports on geography, product ratings, delivery and payments.

Every operator is a pure function over ``Column`` or ``DataFrame`` made of built-in Spark
expressions, so Catalyst can prune, push down and plan it; the caller owns the session, the salt
and every path.
"""

__version__ = "0.1.0"
