"""DataFrame -> DataFrame operators over sightings and the results derived from them.

Every operator is a declarative plan: Catalyst prunes columns, pushes filters into the
scan and turns the aggregates into partial (map-side) plus final stages, so a hot
repository or word is combined before the shuffle instead of landing whole in one task.
"""
