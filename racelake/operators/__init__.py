"""Reusable DataFrame operators: response selection, nested data, quality,
ranking, layout, graphs, ratings and ordered scans."""
