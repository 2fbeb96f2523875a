"""Entity resolution: identify the premise ids, place keys and licences of the same business."""
