"""DataFrame-to-DataFrame operators: parsing, reports, first sightings,
history, keyed tables.  None of them collects rows to the driver."""
