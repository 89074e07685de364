"""DataFrame -> DataFrame transforms.

Modules by domain: ``transactions`` and ``balances`` (bank feed), ``colours``
(favourite-colour votes), ``tweets`` and ``documents`` (tweet feed and index),
``issues`` (issue-tracker pages), ``audit`` (log health), ``scans`` (skew-safe
running aggregates and global ranks), ``sketches`` (bounded-memory summaries),
``similarity`` (near-duplicate grouping) and ``models`` (learned scores).
"""
