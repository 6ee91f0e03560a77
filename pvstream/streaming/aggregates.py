"""Aggregates that a stream keeps up to date window by window."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mergeable:
    """A value over the events of a micro-batch, and how it combines with the value stored before."""

    value: Column
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Distinct:
    """The number of distinct non-null texts of ``item``, compared exactly.

    The texts already met are kept in Spark's keyed state store, so the work of a
    micro-batch follows its own events, and they are forgotten once their window closes.
    """

    item: Column


def added(value: Column) -> Mergeable:
    """A sum or count that grows by its value over new events; null counts as 0."""
    return Mergeable(value, lambda before, now: F.coalesce(before, F.lit(0)) + F.coalesce(now, F.lit(0)))


def counted() -> Mergeable:
    """The number of events."""
    return added(F.count(F.lit(1)))


def smallest(value: Column) -> Mergeable:
    """The smallest value; nulls are ignored."""
    return Mergeable(F.min(value), F.least)


def largest(value: Column) -> Mergeable:
    """The largest value; nulls are ignored."""
    return Mergeable(F.max(value), F.greatest)
