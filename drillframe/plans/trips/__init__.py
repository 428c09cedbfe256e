"""Trip logs: sensor samples recorded while the drill string moves into or out of the hole."""
