"""The gold layer: bronze table repair, reconciliation and business metrics."""
