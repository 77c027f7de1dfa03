"""Jobs over the retail tables: reports, exports, dashboards, checks and pipelines."""
