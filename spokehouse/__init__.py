"""A layered data warehouse for a bike-rental business, built on Spark."""
