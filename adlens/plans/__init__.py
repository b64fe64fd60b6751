"""Jobs: one function per query, each taking a session and a data folder.

A data folder holds the four changelogs as ``client_log.parquet``,
``rule_log.parquet``, ``ad_log.parquet`` and ``partner_log.parquet``. Jobs that
produce tables write them to a fresh folder under the shared work area (see
``adlens.session.work_root``) and return what they wrote.
"""
