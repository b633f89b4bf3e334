"""Runnable jobs: each reads the tables of one catalogue folder and returns or writes a result.

``bookshelf.plans.queries`` holds one function per report or job output, taking
``(spark, base)`` where ``base`` is the folder holding the tables. ``bookshelf.plans.jobs``
holds the maintenance runs that also archive, quarantine and write new tables.
"""
