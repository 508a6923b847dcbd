"""DataFrame-to-DataFrame building blocks: cleaning, aggregates, profiles,
dimension joins, feature encoding and the fare model."""
