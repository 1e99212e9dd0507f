"""Spark jobs that turn raw NFT marketplace trades into analysis-ready tables.

The build prices every trade in US dollars with the ETH/USD quote of its UTC
day, trims price outliers per collection and globally, and keeps the
collections that traded in enough distinct weeks.  Every step is a plain
``DataFrame -> DataFrame`` function built from Spark's own operators, so the
optimizer sees one declarative plan per stage.
"""

from tradeprep.config import BuildConfig

__all__ = ["BuildConfig"]
