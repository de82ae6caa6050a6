"""The fourteen models: four staging views, one intermediate table and nine marts, each a pure transform."""
