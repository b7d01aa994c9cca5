"""Electric-vehicle registrations: profiling, preparation and exploration."""
