"""Table operators over keyed daily series and forecast rows."""
