"""DataFrame transformations of the adverse-event model."""
