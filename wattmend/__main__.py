from wattmend.cli import main

main()
