"""Predefined queries, each a function of ``(spark, archive_dir)`` that returns a DataFrame.

``archive_dir`` is a directory readable by :class:`~faremill.sources.raw.TripArchive`. Queries that
need stored layers build them under a new root in the cluster's shared directory; all others run
directly on the archive in a single plan. Where a plain SQL equivalent exists, it is provided in
``sql/<function name>.sql``.
"""
