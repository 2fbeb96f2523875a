"""Reports on visits, infractions, scores and searches."""
