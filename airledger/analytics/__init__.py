"""Analyses of reliability, routes, weather and timetables beyond the monthly marts."""
