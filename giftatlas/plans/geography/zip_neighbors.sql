FROM neighbours
