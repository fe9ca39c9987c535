SELECT origin FROM home_origins
