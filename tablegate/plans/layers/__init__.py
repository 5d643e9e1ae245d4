"""Moving data through the layers: ingesting, conforming, refreshing, publishing and expiring."""
