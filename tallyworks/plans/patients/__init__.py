"""Cohorts, trends and models over COVID-19 case reports."""
