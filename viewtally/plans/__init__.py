"""End-to-end jobs and the runners that apply each report to a folder of
named tables."""
