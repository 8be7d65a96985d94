"""The editable migration plan and the fleet-wide source-to-target mappings used to build it."""
