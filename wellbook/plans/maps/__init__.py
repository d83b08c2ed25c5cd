"""Concession map: polygons, matching to producing areas, anchor points and symbols."""
